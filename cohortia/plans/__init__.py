"""Jobs: one function per published query, taking a Spark session and the input folder."""
