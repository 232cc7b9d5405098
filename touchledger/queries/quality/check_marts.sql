FROM declared_checks WHERE model SIMILAR TO '(dim|fact|marketing)_.*'
