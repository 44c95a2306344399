"""Assembled queries over a deployment folder.

Each function takes ``(spark, folder)``, reads the landed tables it needs
from ``folder`` and returns the result as a DataFrame.  Streaming jobs run
to the end of the available input and return their sink read back.
"""
