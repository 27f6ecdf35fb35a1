"""Event, seat and cast analytics for performing-arts venues, on PySpark."""
