"""Column expressions shared by the jobs. All use Spark built-ins and run entirely in the JVM.

Arguments typed ``str`` are column names or SQL expressions.
"""
