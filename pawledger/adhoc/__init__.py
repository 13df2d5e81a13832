"""Ad hoc Spark SQL access to the shelter tables, report cohorts and business rules."""
