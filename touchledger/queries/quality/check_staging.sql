FROM declared_checks WHERE model LIKE 'clean%'
