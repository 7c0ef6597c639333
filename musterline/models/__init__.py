"""Machine learning jobs that use supporter behaviour to score supporters and suggest audiences."""
