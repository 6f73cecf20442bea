SELECT * FROM bucket_sales
