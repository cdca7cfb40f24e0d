"""Jobs that analyze individual stations and their time series of readings."""
