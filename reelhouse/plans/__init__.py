"""Multi-step jobs that chain several operators in request order."""
