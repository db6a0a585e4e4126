"""Jobs that combine operators, write their outputs, and the named queries over a data folder."""
