"""Jobs over a folder of tables: each public function takes (spark, root) and returns the
DataFrame of one output; the writers persist outputs with their provenance."""
