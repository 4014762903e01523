"""Published jobs. Each takes a session and the folder holding the tables
(``<name>.parquet``) and returns one DataFrame; jobs that publish a table also
take the folder to write to."""
