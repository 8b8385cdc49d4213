"""Jobs that read and write stored tables, and every query run over a folder of tables."""
