"""Column expressions built from ``pyspark.sql.functions``; they run JVM-side per row."""
