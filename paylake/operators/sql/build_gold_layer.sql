@GOLD_COUNTS@
