"""fundlake: cleaning, validation, loading and analytics of mutual-fund datasets on Spark."""

__version__ = "0.1.0"
