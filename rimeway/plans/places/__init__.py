"""Geospatial jobs for accidents and measuring sites."""
