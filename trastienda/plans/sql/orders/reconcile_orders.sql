SELECT * FROM order_report
