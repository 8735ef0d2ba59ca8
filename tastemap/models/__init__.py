"""Rating prediction models: gradient-boosted trees, bias baselines and latent factors."""
