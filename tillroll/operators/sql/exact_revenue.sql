sum(revenue::DECIMAL(28, 2))
