"""Models, reports, the check suite and the daily refresh job."""
