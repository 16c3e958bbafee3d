"""Column expressions shared by the operators. All use Spark built-ins, so no Python runs on the executors."""
