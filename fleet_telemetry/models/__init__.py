"""Models trained on fleet readings. Only their small parameter sets are collected to the driver."""
