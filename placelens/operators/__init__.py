"""DataFrame -> DataFrame operators.  None of them collects data; each
returns a lazy plan that Spark optimises and distributes."""
