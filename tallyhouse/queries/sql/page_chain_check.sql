SELECT * FROM chain_problems
