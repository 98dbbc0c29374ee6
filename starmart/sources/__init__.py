"""Raw schemas, CSV scanning, raw-table loading and publishing of models."""
