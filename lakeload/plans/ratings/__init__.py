"""Product reviews: the ratings extract and its downstream datasets."""
