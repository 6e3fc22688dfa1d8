"""Models that flag reporting problems: rejections, missing grants and types, and release delays.

Each job holds out the rows whose id is divisible by five, trains on the rest, saves the model,
scores every row with the reloaded model, and writes holdout metrics to ``quality`` next to it.
"""
