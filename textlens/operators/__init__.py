"""DataFrame operators: lexicons, sentiment model, features, ordinals, evaluation."""
