"""The weekly profile: mean temperatures and accident counts by weekday and hour."""
