"""Analytics on the cleaned time series: alternative imputation methods, energy yield and mergeable sketches."""
