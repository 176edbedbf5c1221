@BRONZE_COUNTS@
