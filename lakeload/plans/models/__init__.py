"""Models that impute the missing categories, ratings and prices found during cleansing."""
