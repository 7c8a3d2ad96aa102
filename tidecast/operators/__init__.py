"""DataFrame-in, DataFrame-out operators over long tables of many series."""
