"""DataFrame operators: rules, cleaning, marts, features, models and reads."""
