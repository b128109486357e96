"""Business reports, grouped by subject area. Each takes a SparkSession and a source and returns a DataFrame.

Unless a report says otherwise, returns and duplicate sales count like any other sale, strings are compared exactly,
nulls form their own group, and nulls sort last. "Booked" sales are those whose date, store and product keys all match
a dimension row.
"""
