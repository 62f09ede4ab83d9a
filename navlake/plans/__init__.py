"""Pipeline jobs. Each reads landed input or stored tables, writes to a store and returns a summary report.

A job publishes its tables atomically, so a failed run changes nothing and is safe to retry. Any job that accepts a
landed file or folder also accepts a DataFrame of the same lines.
"""
