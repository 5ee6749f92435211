"""MLlib models: the class-weighted logistic pipeline and a tree baseline."""
