"""Model parameter estimation and imputation of missing inputs."""
