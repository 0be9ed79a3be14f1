"""Models trained on the trip fact table.

Each fit scans its training trips once, aggregating them to counts and sums per combination of features such
as zone and hour. The rest of training runs on that aggregate, whose size does not scale with the trip count.
"""
