"""The regressors that training and scoring jobs run inside their tasks."""
