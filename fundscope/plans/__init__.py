"""Jobs that read a folder of raw tables and compose the operators, one function per query."""
