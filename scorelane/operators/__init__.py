"""DataFrame -> DataFrame operators: binding, rejection, scoring, routing, metrics, features."""
