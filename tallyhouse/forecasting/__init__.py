"""Weekly forecasting for any number of series: models, backtesting, champion selection and run publishing."""
