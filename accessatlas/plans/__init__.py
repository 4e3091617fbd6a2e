"""The access model over one data folder and the daily batch jobs built on it."""
