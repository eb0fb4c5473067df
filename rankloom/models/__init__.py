"""Models over encoded rows and the Spark jobs that train them."""
