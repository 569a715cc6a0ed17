from txnlens.cli import main

raise SystemExit(main())
