"""Statistical models of trip data.

Each model trains on an aggregate whose size is bounded by the number of locations and time periods,
so training scans the trips once regardless of the number of iterations.
"""
