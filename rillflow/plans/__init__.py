"""Named batch jobs. Each takes ``(spark, root)`` — ``root`` is the folder
holding the input tables — plus its own parameters, and returns a DataFrame."""
