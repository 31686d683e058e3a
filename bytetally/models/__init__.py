"""Statistical models and iterative algorithms: forecasts, clustering, change points, baselines and explanations."""
