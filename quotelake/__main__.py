from quotelake.cli import main

raise SystemExit(main())
