"""Word counts and rankings, features, classifiers, metrics and corpus checks."""
