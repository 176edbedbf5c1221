@SILVER_COUNTS@
