"""Generic DataFrame operators that Spark either lacks or can only run on a single partition."""
