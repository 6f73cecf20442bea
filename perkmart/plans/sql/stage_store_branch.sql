SELECT * FROM store_branch
