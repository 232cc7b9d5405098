FROM rebuilt_marketing_performance
