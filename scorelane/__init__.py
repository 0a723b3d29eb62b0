"""scorelane: apply tabular models to tables, files and streams with Spark.

Models are held as rows of coefficients and compiled into Spark ``Column``
expressions, so scoring runs inside whole-stage code generation with no Python
workers. Around that core the package binds raw rows to a model's features,
sets bad rows and files aside, shapes and writes predictions, and offers the
data work that surrounds a deployed model: splitting, profiling, feature
engineering, training, evaluation metrics and explanations.
"""

from scorelane.models import Feature, LinearModel, load_model

__all__ = ["Feature", "LinearModel", "load_model"]
