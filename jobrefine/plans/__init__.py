"""Jobs that run the operators end to end and write their outputs."""
