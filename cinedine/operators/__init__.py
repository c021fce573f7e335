"""Operators: functions from DataFrames (and parameters) to DataFrames.

None of them collects table rows to the driver or loops over rows in Python;
each returns a lazy DataFrame that Catalyst plans as a whole.
"""
