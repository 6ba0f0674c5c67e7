"""MLlib model jobs: matrices, linear and boosted classifiers, tuning."""
