"""NumPy forward and backward passes for one mini-batch. These run inside Spark tasks; see ``models.training``."""
