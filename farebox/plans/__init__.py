"""The trip questions: DataFrame plans and their entry points."""
