"""DataFrame -> DataFrame operators: cleaning, profiles, cohorts, statistics, models."""
