"""Jobs: loads, mart rebuilds, the daily refresh, ad-hoc SQL and named reports."""
