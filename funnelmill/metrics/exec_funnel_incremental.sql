${exec_funnel_daily}
