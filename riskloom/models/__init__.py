"""Binary classifiers: fitting, tuning, saving and scoring."""
