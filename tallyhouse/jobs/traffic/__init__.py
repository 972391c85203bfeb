"""Jobs that analyze recorded browser traffic."""
