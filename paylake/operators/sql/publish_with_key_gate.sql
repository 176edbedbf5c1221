@GATE@
