"""Jobs that report or fix data quality issues in the inputs."""
