"""CSV deliveries with lines that cannot be read, and column names."""

import pytest
from pyspark.sql import functions as F
from tidecast.functions.naming import replace_in_columns, sanitize_columns
from tidecast.sources.tables import SCHEMAS

# made up for the test: unreadable lines and texts with commas, quotes and line breaks
FILES = {
    "a.csv": ',transaction_date,merchant_id,Total_Transaction,Total_Paid\n'
             '1,2020-01-01,7,3,1.5\n2,2020-01-02,7\n3,2020-01-03,7,4x,2.0\n4,"see, ""note""\nbelow",7,5,2.5\n5,01.02.2020,8,,3\n',
    "b.csv": ',transaction_date,merchant_id,Total_Transaction,Total_Paid\n6,2020-01-04,7,6,\n7,2020-01-05,7,6,1,9\n,2020-01-06,7,6,1\n',
}


def test_names_are_changed_together_and_never_made_equal(spark):
    df = spark.range(1).select(F.lit(1).alias("a b"), F.lit(2).alias("ab"), F.lit(3).alias("day_x"))
    assert replace_in_columns(df, "day", "date").columns == ["a b", "ab", "date_x"]
    for change in (lambda: replace_in_columns(df, " ", ""), lambda: sanitize_columns(df.columns)):
        with pytest.raises(ValueError, match="would both be named"):
            change()
    assert sanitize_columns(["a-b c", "ü1_"]) == ["abc", "1_"]
